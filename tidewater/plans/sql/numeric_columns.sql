SELECT voyage_id, survived, pclass, age, sibsp, parch, fare FROM passengers
