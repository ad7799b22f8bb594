"""End-to-end plans: the bronze load, the silver build and its refresh."""
