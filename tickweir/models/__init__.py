"""Models fitted by distributed aggregation. Only model parameters are collected to the driver."""
