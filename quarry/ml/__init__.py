"""Model training, tuning and evaluation on MLlib and distributed gradients."""
