"""Model training, scoring, evaluation and explanation. Fitting uses MLlib; everything else uses the DataFrame API."""
