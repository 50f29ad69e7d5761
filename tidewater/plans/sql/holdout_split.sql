SELECT * FROM holdout_split
