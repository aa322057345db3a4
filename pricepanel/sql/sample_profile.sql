SELECT * FROM {{sample_profile_w}} p
