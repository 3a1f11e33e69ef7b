"""Statistical and machine learning model outputs."""
