"""Models trained on the catalogue and the sensor logs."""
