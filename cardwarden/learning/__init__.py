"""Models trained on transaction history and analyst reviews, for cases where no fixed threshold suits every card."""
