"""Jobs that decode, publish and monitor the raw feed."""
