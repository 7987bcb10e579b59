SELECT * FROM recipes
