"""Models for forecasting, classification, clustering and counterfactual estimation."""
