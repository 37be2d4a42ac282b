SELECT * EXCLUDE landed_on FROM landed_bio
