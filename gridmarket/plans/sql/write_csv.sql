SELECT * REPLACE (
    if(isnan(totaldemand), NULL, totaldemand) AS totaldemand,
    if(isnan(availablegeneration), NULL, availablegeneration) AS availablegeneration
)
FROM dispatch_regionsum
