"""Business reports on the star schema: activity over time, sales, sellers, items and buyers."""
