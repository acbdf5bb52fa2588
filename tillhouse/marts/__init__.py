"""The sales mart: staging views, supply costs, dimensions and facts."""
