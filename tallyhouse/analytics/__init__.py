"""Sales, order, payment and catalogue analytics, implemented as DataFrame transformations."""
