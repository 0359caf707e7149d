"""Machine learning on orders and chats: prediction, forecasting, segmentation and outlier detection."""
