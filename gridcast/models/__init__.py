"""Forecasting models fitted per series and horizon."""
