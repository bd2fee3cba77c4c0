"""Jobs that chain operators and models and write the results to a warehouse release."""
