"""Audience behaviour models. Feature engineering, training and scoring all run on Spark."""
