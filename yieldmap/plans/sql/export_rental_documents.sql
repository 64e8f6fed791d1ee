SELECT * REPLACE (_id[1] AS _id) FROM rentals
