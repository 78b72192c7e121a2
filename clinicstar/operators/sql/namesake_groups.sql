SELECT 'clinic' AS entity, ClinicName AS name, CAST(count(DISTINCT ClinicID) AS BIGINT) AS ids,
       list_sort(list(DISTINCT ClinicID)) AS id_list
FROM clinics GROUP BY ClinicName HAVING count(DISTINCT ClinicID) >= 2
UNION ALL
SELECT 'provider', ProviderName, CAST(count(DISTINCT ProviderID) AS BIGINT), list_sort(list(DISTINCT ProviderID))
FROM providers GROUP BY ProviderName HAVING count(DISTINCT ProviderID) >= 2
