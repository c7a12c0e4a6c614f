SELECT * FROM rating_lines WHERE line <> ''
