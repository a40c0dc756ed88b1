-- The categories to which the grace period applies.
VALUES ('824A Accept 824B Not Received'), ('824B Validation Error'), ('824B Not Loaded In Provider')
