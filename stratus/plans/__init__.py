"""End-to-end loads over a warehouse folder: weather facts and dimensions,
air-quality deliveries, and stored reports."""
