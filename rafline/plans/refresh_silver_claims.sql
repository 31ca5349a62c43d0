select * from silver
