"""Business reports over the silver table and the star schema."""
