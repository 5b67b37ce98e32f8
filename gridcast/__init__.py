"""Forecasting and EV-charging load control for solar-plus-charger sites on Spark.

Raw gateway telemetry of many sites becomes clean telemetry, a regular
15-minute interval table and a feature table; forecasters predict the next
interval's PV output and EV demand; a decision rule throttles charging when
the forecast exceeds PV plus the grid limit; and evaluation jobs report
forecast accuracy, significance, limit sensitivity and charger utilisation.
"""
