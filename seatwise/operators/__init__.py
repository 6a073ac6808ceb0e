"""Generic DataFrame operators. All are independent of the subscription domain and tolerate hot keys."""
