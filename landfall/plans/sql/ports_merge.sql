SELECT * FROM ports
