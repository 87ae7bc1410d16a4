SELECT departure, destination, distance_km, source FROM routes
