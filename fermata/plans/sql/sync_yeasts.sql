SELECT * FROM yeasts
