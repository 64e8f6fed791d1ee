FROM postcode_borders WHERE postcode_a < postcode_b
