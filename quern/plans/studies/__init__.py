"""Five modelling studies: phishing websites, penguin species, big tips, tip regression and passenger survival."""
