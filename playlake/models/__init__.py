"""Models trained on the star schema: recommendations, skip and churn prediction, and listener segmentation."""
