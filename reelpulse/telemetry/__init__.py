"""Sensor telemetry: messages received from the broker, and publisher logs of the readings sent."""
