"""Models trained on sales data: pricing, repeat purchases, segmentation, forecasting and anomaly detection."""
