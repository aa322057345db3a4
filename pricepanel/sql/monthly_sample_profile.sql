SELECT * FROM {{sample_profile_m}} p
