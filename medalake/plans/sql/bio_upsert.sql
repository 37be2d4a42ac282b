SELECT * FROM changed_register
