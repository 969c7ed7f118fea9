"""Market analytics jobs on ticks: bars, prices, price moves and models."""
