select * from training
