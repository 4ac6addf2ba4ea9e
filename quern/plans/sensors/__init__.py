"""Room sensor pipelines: ADC calibration, topic messages, time series and dashboard gauges."""
