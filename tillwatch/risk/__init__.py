"""Risk scoring pipeline that transforms raw tables into one scored row per order."""
