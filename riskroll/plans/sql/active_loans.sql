select * from bureau where CREDIT_ACTIVE = 'Active'
