"""Small predictive models over the shop's data, trained and applied on Spark."""
