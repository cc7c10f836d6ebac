SELECT * EXCLUDE (feed) FROM schema_violations WHERE feed = 'inventory_feed'
