SELECT * FROM passengers
