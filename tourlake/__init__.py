"""A PySpark lakehouse for travel-booking deliveries: from landed CSV files to gold tables."""
