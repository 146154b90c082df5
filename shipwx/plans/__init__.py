"""DataFrame plans of the bronze, silver, weather and gold layers."""
