"""Graph analytics on the network of contacts linked by shared activities."""
