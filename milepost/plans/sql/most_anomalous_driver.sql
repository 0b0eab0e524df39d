SELECT * EXCLUDE (ranked_by) FROM $top_drivers WHERE ranked_by = 'abs_z_score'
