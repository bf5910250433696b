-- The gateways whose latest document has all that a poll needs.
WITH agents AS (
    SELECT doc ->> '$.data.publicId' AS agent_id, user_id,
        doc ->> '$.data.deviceId' AS building_id,
        doc ->> '$.data.description' AS description,
        doc ->> '$.data.activeVpnSession.vpnAddress' AS ip_vpn,
        doc ->> '$.data.config.routerLan.network' AS network,
        doc ->> '$.data.config.routerLan.netMask' AS network_mask,
        [(device ->> 'ipAddress') FOR device IN json_extract(doc, '$.data.devices[*]')
         IF (device ->> '$.dataProtocol.publicId') = 'bacnet-ip'][1] AS bacnet_device,
        [TRY_CAST(part AS INTEGER) FOR part IN string_split(network_mask, '.')] AS octets
    FROM ${landed_documents}
    WHERE kind = 'agent' AND agent_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY file_id DESC) = 1
)
SELECT agent_id, user_id, building_id, description, ip_vpn, network, network_mask,
    CASE WHEN regexp_full_match(network_mask, '[0-9]+(\.[0-9]+){3}')
              AND list_count(octets) = 4 AND list_max(octets) <= 255
         THEN list_sum([bit_count(octet) FOR octet IN octets])::INTEGER END AS mask_bits,
    bacnet_device
FROM agents
WHERE (building_id || ip_vpn || network || network_mask || bacnet_device) IS NOT NULL
