SELECT * FROM broods WHERE clutchtype_calculated = 'first'
