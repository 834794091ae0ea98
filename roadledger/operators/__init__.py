"""DataFrame-to-DataFrame operators the warehouse and analyses share."""
