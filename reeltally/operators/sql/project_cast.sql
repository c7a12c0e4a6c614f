SELECT zip, age::DOUBLE AS age FROM users
