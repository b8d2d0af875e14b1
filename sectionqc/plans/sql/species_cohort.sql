SELECT * FROM {{clean_tracker}} WHERE species = 'mouse'
