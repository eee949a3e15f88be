SELECT * FROM baseline WHERE valuable
