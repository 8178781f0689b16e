-- Every clean link with its customer and its customer type.
SELECT CustomerSegmentKey, s.Id AS CustomerSegmentId, CustomerId, CustomerTypeId, CustomerKey,
       CompanyName, Address, Phone, CustomerDemographicKey, Description
FROM clean_segments AS s
LEFT JOIN clean_customers AS c ON c.Id = s.CustomerId
LEFT JOIN clean_types AS t ON t.Id = s.CustomerTypeId
