"""Query plans and jobs composed from the operators."""
