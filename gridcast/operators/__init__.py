"""DataFrame -> DataFrame operators of the forecasting and control pipeline."""
