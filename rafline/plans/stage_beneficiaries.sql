select * from staged
