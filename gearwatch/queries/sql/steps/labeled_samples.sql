SELECT * FROM last_sendings WHERE feed = 'labeled'
