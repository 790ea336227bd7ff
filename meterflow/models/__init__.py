"""Models fitted to meter data: forecasts, load shapes and appliance detection."""
