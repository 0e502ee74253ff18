SELECT * FROM weather WHERE obs_date >= (SELECT max(obs_date) - 730 FROM weather)
