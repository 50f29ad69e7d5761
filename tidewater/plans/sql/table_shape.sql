SELECT count(*) AS rows, CAST(16 AS INTEGER) AS columns FROM passengers
