"""Models trained on order history: segmentation, risk scoring, forecasting and recommendations."""
