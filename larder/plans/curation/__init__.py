"""The silver layer: cleaning, data quality and order table updates."""
