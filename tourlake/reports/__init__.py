"""Business reports over the feeds, the silver history and the booking events."""
