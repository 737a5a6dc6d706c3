"""Models trained on the event store: propensity, forecasting, segmentation and recommendation."""
